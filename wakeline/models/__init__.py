"""Machine learning models. Each module trains a model, saves it to a folder and loads it from there for scoring."""
