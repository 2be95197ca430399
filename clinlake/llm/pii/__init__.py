"""PII detection and redaction: high-recall patterns generate candidate spans, and boosted trees classify them."""
