"""DataFrame operators of the mobility and resilience analysis."""
