"""DataFrame -> DataFrame building blocks: cleaning, augmentation, star schema, scores, views,
measures, estimates and models."""
