"""Dashboard metrics, root-cause analysis, experiments and policy effects."""
