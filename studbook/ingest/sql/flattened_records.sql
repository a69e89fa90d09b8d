SELECT
    * EXCLUDE (weight, height, image),
    weight.imperial AS weight__imperial, weight.metric AS weight__metric,
    height.imperial AS height__imperial, height.metric AS height__metric,
    image.url AS image__url, image.width AS image__width, image.height AS image__height
FROM breed_records
