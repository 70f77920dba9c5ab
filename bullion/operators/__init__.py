"""DataFrame operators: resampling, rolling windows, joins, latest values, checks."""
