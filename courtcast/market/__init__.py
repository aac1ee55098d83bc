"""Betting odds: historical closing lines and the live feed."""
