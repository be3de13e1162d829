"""stockwise: supply-planning analytics as Spark DataFrame jobs.

The library turns planning tables (forecasts, orders, inventory, lead times,
production lines) into keyed parameter tables, generates and scores
production plans, validates plans, ranks them on the service/revenue
trade-off, compares scenarios, measures forecast accuracy and profiles
demand and lead times.  Every operator is a function from DataFrames to a
DataFrame built from Spark's built-in expressions, so Catalyst plans the
work and it runs unchanged from a laptop to a cluster.
"""

from stockwise.settings import Horizon, PlanSettings, PLAN_HORIZON

__all__ = ["Horizon", "PlanSettings", "PLAN_HORIZON"]
