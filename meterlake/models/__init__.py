"""Models fitted to the processed rides. Predictive models are evaluated on a time-based holdout."""
