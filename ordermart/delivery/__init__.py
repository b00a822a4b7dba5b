"""Late-delivery prediction: feature engineering, sampling, model training and evaluation."""
