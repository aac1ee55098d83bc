"""Pregame features for both teams in a matchup."""
