"""labelflow: Spark jobs that build and audit labelled network-traffic datasets.

The library turns recorded lab data (capture frames, switch counter polls,
controller sightings) into labelled packet, flow-statistics and two-way flow
tables, combines and cleans many runs, and audits the results for quality,
class balance, timeline alignment and label leakage.  Every job is a
DataFrame -> DataFrame function, so Catalyst plans it and the cluster runs it.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
