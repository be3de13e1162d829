"""Operators: functions from DataFrames to a DataFrame.

parameters  keyed planning parameter tables (stock, forecast, capacity, lanes,
            lead times, orders, prices, index sets)
evaluate    score any production plan: arrivals, stock projection, unmet
            orders, capacity use, objectives
allocate    candidate plans by set-based capacity allocation per service share
solutions   parse solver output into plan tables and exact run totals
pareto      service/revenue dominance, compromise plan, threshold sweep
validate    plan checks that return violating rows
kpis        report tables and scenario comparison
forecast    forecast accuracy, extremes, autocorrelation
profile     demand and lead-time profile
"""
