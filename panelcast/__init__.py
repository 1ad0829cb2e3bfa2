"""Spark jobs for customer-value forecasting on periodic snapshots."""

from panelcast.spec import DEFAULT_SPEC, Calendar, PanelSpec, Transition

__all__ = ["DEFAULT_SPEC", "Calendar", "PanelSpec", "Transition"]
