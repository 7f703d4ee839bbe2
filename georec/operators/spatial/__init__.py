"""Spatial joins. Unless stated otherwise, points have a unique ``id`` plus ``lat`` and ``lon``."""
