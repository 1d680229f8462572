"""Model fitting on MLlib: boosted trees per class, model comparison, and small saved artefacts."""
