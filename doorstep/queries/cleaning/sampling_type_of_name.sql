CASE WHEN contains(driver_name, 'NEXT') THEN 'fulltime'
     WHEN contains(driver_name, 'FRLA') THEN 'freelancer'
     WHEN regexp_matches(driver_name, 'FTS|AGAR|XDOCT|TSS|GRAB|RAGA|AHA') THEN '3PLs'
     ELSE 'others' END
