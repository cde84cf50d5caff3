SELECT resource_id, page_offset, place, unnest(json_transform(record, '{{header_shape}}'))
FROM {{feed_records}}
WHERE dataset = 'basic'
