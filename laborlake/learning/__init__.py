"""Models trained on warehouse data to impute missing values and replace supplied language resources."""
