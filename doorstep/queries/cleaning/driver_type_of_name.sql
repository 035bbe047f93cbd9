CASE WHEN contains(upper(driver_name), 'NEXT') THEN 'fulltime'
     WHEN regexp_matches(upper(driver_name), 'AGAR|518-FRLA|XDOCT|XDOCK|936-TSS|GRAB') THEN '3PLs'
     WHEN contains(upper(driver_name), 'FRLA') THEN 'freelancer'
     ELSE 'others' END
