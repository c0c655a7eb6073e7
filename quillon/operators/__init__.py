"""Reusable DataFrame operators: series positions and offsets, interval joins,
binning and funnels, profiling, scalers, least squares, quantiles, nearest
neighbours and tree-ensemble tools."""
