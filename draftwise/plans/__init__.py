"""Jobs over a data folder: each reads the stored tables it needs and returns the
result DataFrame. ``run_*`` functions also write their outputs."""
