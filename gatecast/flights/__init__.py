"""Flight-delay pipelines that apply the operators and models to on-time records."""
