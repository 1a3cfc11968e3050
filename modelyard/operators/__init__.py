"""DataFrame operators: ratings prep, ranking and error metrics, curves, confusion
metrics, gain and lift, profiling, feature preparation and the promotion gate."""
