"""DataFrame-in, DataFrame-out operators: split, joins, ranking, effects, tuning, profiles."""
