"""Distributed model fitting.

Fact rows stay on the executors; only aggregates (gradient and Hessian
sums, histograms, tree structures, coefficient vectors) reach the driver.
"""
