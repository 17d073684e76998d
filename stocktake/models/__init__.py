"""Models trained on inventory data, with holdout evaluation."""
