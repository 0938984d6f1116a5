"""DataFrame -> DataFrame building blocks: decoding, features, the forest,
detection, attack rules, reports, filters and data-quality checks."""
