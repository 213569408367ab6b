"""Ready-made questions, each a function of a session and a folder of input tables.

An optional ``Setup`` brings other rules, other feature lists or a finished study to start from.
Without one, whatever a query stores goes to a fresh scratch workspace.
"""
