"""Query plans of the shop: feed validation and load, reports, payment, profile,
cart and catalogue analytics. Each job is a function of DataFrames; the ``*_job``
functions of (spark, base_dir) read the landed tables under ``base_dir`` first."""
