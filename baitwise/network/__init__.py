"""Graph algorithms on the pooled interaction network.

``edges`` has one row per undirected edge, with ``protein_a < protein_b``. Every step is a join and
an aggregation, so a hub's edges are never collected in a single task. Every iterative algorithm
runs to convergence.
"""
