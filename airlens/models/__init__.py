"""Models trained on sensor readings for forecasting, estimation, clustering and fault detection."""
