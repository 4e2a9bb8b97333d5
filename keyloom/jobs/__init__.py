"""Entry points that read topics and write topics or tables."""
