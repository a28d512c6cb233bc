"""Plan building blocks the operators share: skew-safe numbering and windows,
restart-safe writes and the shared working folder."""
