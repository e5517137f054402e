"""Models fitted to each sensor's own data: baselines, daily profiles, forecasts and fault detection."""
