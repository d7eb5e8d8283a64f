"""retailyard: a Spark engine for consolidating retail branch data.

Branch extracts are validated and staged (:mod:`retailyard.operators.quality`),
loaded without duplicates into an append-only star warehouse
(:mod:`retailyard.plans.load`), rolled up into a weekly mart
(:mod:`retailyard.plans.mart`), and a lost branch can be rebuilt from the
warehouse (:mod:`retailyard.plans.restore`).  :mod:`retailyard.plans.jobs`
holds ready-to-run jobs over a folder of extracts.
"""
