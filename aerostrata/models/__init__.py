"""Models trained on the data mart and the observations. Training and scoring are both distributed."""
