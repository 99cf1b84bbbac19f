"""Inputs and outputs: table readers (``tables``), file sources (``files``),
sinks (``sinks``) and keyed partition merges into stored tables (``store``)."""
