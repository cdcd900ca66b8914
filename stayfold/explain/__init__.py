"""Price model explainability: exact Shapley values and attribution reports."""
