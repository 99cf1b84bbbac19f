"""DataFrame-to-DataFrame building blocks.

``series`` (daily series, windows, quantile labels), ``storms`` (track
parsing, daily summaries, storm flags), ``spatial`` (tiled box joins),
``grid`` (archive listing, ingest, regional means, newest-file choice),
``forecasts`` (current rows, alerts, outlooks, chart tables), ``metrics``,
``ranking`` (exact distributed ranks), ``sampling`` (split, oversampling),
``models`` (MLlib forests) and ``delivery`` (alert sink).
"""
