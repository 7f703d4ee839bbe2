"""Generic distributed operators, independent of the trip, place and rating domain models."""
