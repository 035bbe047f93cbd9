-- Where each file has each of the 35 columns.
WITH plain AS (
    SELECT column_name FROM (DESCRIBE attempts) WHERE column_name <> 'row_id'
),
criteria(column_name, current_header, legacy_header) AS (VALUES
    ('late_attempt', 'Fail attempt sau 10PM', 'Thời gian ghi nhận fail attempt phải trước 10PM'),
    ('too_few_calls', 'Lịch sử tối thiểu 3 cuộc gọi ra', 'Lịch sử tối thiểu 3 cuộc gọi'),
    ('calls_too_close', 'Thời gian giữa mỗi cuộc gọi tối thiểu 1p',
     'Thời gian giữa mỗi cuộc gọi tối thiểu 1 phút'),
    ('call_after_fail', 'Thời gian gọi sớm hơn hoặc bằng thời gian xử lý thất bại', NULL),
    ('ring_too_short',
     'Tối thiểu 3 cuộc gọi với thời gian đổ chuông >10s trong trường hợp khách không nghe máy',
     'Thời gian đổ chuông >10s trong trường hợp khách không nghe máy'),
    ('no_connected_call', 'Không có cuộc gọi thành công', 'No Record'),
    ('no_standard_call', 'Không có cuộc gọi tiêu chuẩn', NULL),
    ('no_pod_photo', 'Không có hình ảnh POD', NULL)
),
wanted AS (
    SELECT column_name, coalesce(current_header, column_name) AS current_header, legacy_header
    FROM plain LEFT JOIN criteria USING (column_name)
)
SELECT file_name, column_name,
       coalesce(list_position(cells, current_header), list_position(cells, legacy_header)) AS position
FROM ({{feed_records}}), wanted
WHERE is_header
