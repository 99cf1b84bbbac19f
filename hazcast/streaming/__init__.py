"""Structured Streaming versions of the incremental jobs: forecast merge
(``forecasts``), first-exceedance alerts (``forecasts``), daily storm summary
(``storms``) and the regional series as grid files land (``grid``)."""
