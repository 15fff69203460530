"""Models trained on warehouse data. The latest batch is held out so each model is evaluated on unseen rows."""
