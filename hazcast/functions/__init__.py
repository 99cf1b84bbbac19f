"""Column expressions: value parsing and cleaning (``values``) and alert, outlook
and chart text, colours and risk levels (``messages``)."""
