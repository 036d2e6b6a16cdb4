"""Analytical reports: KPIs, root-cause breakdowns, dashboard tables and capacity metrics.

Reports take and return DataFrames, with monetary and rounded values as exact decimals. Reports that need
only additive measures also accept pre-aggregated totals instead of orders; see :mod:`lastleg.operators.totals`.
"""
