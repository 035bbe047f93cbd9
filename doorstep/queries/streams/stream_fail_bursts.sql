{{fail_bursts}}
