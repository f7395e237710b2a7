SELECT *, make_timestamp(epoch_us(changed_at))::DATE AS change_day FROM typed_updates
