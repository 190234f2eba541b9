-- uses: city_ad_clicks
SELECT * FROM city_ad_clicks
