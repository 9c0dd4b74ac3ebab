"""Bounded-error estimates for previews and for metrics too expensive to compute exactly."""
