"""Structured Streaming jobs that keep stored results current as reports arrive.

Reports can be restated months later, so no job uses a watermark or drops late data. Every job can
be stopped at any point and restarted from the same location.
"""
