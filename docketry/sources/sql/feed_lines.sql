SELECT resource_id, page_offset, place, unnest(json_transform(record, '{{line_shape}}'))
FROM {{feed_records}}
WHERE dataset = 'services'
