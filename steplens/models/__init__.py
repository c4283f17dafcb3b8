"""Models learned from run logs: predictions, profiles, forecasts, change points and the process map."""
