"""Planning models: price elasticity, host churn and guest value."""
