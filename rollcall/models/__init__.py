"""Models trained on the telemetry: churn, forecasts, segments, platform rules and anomalies."""
