"""Models trained on the catalogue to impute missing values and evaluate its hard-coded rules."""
