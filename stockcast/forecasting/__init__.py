"""Demand forecasting models and per-product model selection.

Every model is a column expression over a series table, so splitting, scoring, selection and
refitting form a single Spark plan. Only the numeric solvers run in Python, on Arrow batches.
"""
