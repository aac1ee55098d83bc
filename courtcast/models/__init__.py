"""Training, validation and persistence of the forecasting models."""
