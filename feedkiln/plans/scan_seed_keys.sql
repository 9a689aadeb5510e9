-- Distinct video keys of the seed list.
SELECT DISTINCT youtube_id FROM channel_videos
