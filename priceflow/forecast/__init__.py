"""Next-month inflation forecasting by item and region, model evaluation, and forecast-based pricing."""
