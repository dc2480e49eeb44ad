"""Models trained on stored data. Forecasts train on earlier periods only and score the later ones."""
