SELECT row_id, tracking_id,
       CASE WHEN contains(tracking_id, 'SPE') THEN 'Shopee'
            WHEN contains(tracking_id, 'NLVN') THEN 'Lazada'
            WHEN contains(tracking_id, 'KNJVN') THEN 'Tiktok'
            WHEN contains(sales_channel, 'RSPVNSPEVN') THEN 'Shopee'
            ELSE sales_channel END AS sales_channel
FROM attempts
