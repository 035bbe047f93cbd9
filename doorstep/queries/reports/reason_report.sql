{{reason_metrics}}
