SELECT notice_id, record_index, status_code, bucket, object_key, partition_date FROM receipts
