"""Weather readings: exploratory analysis, feature engineering and forecasting examples."""
