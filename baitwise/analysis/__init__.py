"""Analyses of measurements and scores, built on the core operators.

Common arguments: ``cells`` is the output of ``report_cells``, ``labels`` of ``run_labels`` and
``members`` of ``prey_sets``.
"""
