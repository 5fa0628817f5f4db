"""Receipt-log listings and decoding, and the stage tables written between jobs."""
