{{hub_report}}
