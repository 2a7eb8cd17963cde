SELECT
    snapshot_id, message_no, topic, element_no,
    IF(topic = 'raw/station', payload ->> 'code', payload ->> 'stationcode') AS code
FROM gathered_messages
