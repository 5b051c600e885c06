"""Local surrogate (LIME) explanations of risk scores (Ribeiro et al., KDD 2016), computed for entire tables."""
