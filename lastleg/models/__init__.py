"""Rule-based scoring, model fitting, prediction and forecasting."""
